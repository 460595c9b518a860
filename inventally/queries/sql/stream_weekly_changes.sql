SELECT date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start, change_type, count(*) AS n_changes,
       count(*) FILTER (country_code = 'WO') AS n_international,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 168 * 3600000000) AS n_late
FROM (SELECT DISTINCT * FROM publication_changes) GROUP BY ALL
