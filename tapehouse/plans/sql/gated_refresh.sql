WITH results AS (
    SELECT 'staging' AS layer, * FROM $staging_quality_report
    UNION ALL SELECT 'core', * FROM $core_quality_report
    UNION ALL SELECT 'mart', * FROM $mart_quality_report
),
gated AS (
    SELECT *,
           CASE WHEN bool_or(layer = 'staging' AND NOT passed) OVER () THEN 'blocked'
                WHEN bool_or(layer = 'mart' AND NOT passed) OVER () THEN 'failed'
                ELSE 'passed' END AS run_status,
           layer = 'staging' OR run_status <> 'blocked' AS refreshed,
           refreshed AND layer <> 'core' AS checked
    FROM results
)
SELECT model, layer, refreshed,
       count(*) FILTER (checked) AS checks_run,
       count(*) FILTER (checked AND NOT passed) AS checks_failed,
       sum(if(checked, failures, 0))::BIGINT AS failures,
       run_status
FROM gated
GROUP BY ALL
