-- Each history row three times: for the world, its country group and its country.
SELECT unnest(['total', 'group', 'country']) AS level, unnest(['', d.country_group, h.country_region]) AS member, h.*
FROM {daily_history} h JOIN {dimension} d ON d.lu_id = h.lu_id
