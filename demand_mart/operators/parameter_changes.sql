-- Parameter changes per carrier between consecutive SY runs.
, lagged AS (
    SELECT *, lag(run_ts) OVER w AS previous_ts,
        lag(run_flag) OVER w AS p_run_flag,
        lag(week_index) OVER w AS p_week_index,
        lag(lead_inspection) OVER w AS p_lead_inspection,
        lag(lead_operation) OVER w AS p_lead_operation,
        lag(lead_safety) OVER w AS p_lead_safety,
        lag(lead_ra) OVER w AS p_lead_ra,
        lag(min_days) OVER w AS p_min_days,
        lag(min_qty) OVER w AS p_min_qty,
        lag(max_days) OVER w AS p_max_days,
        lag(qty_flag) OVER w AS p_qty_flag,
        lag(smm) OVER w AS p_smm,
        lag(sve) OVER w AS p_sve,
        lag(sva) OVER w AS p_sva,
        lag(me) OVER w AS p_me,
        lag(be) OVER w AS p_be,
        lag(tol) OVER w AS p_tol
    FROM opening WHERE run_type = 'SY'
    WINDOW w AS (PARTITION BY carrier_id ORDER BY run_ts)
),
diffs AS (
    SELECT carrier_id, plant, run_ts, previous_ts,
        list_filter([
            CASE WHEN run_flag IS DISTINCT FROM p_run_flag THEN 'run_flag' END,
            CASE WHEN week_index IS DISTINCT FROM p_week_index THEN 'week_index' END,
            CASE WHEN lead_inspection IS DISTINCT FROM p_lead_inspection THEN 'lead_inspection' END,
            CASE WHEN lead_operation IS DISTINCT FROM p_lead_operation THEN 'lead_operation' END,
            CASE WHEN lead_safety IS DISTINCT FROM p_lead_safety THEN 'lead_safety' END,
            CASE WHEN lead_ra IS DISTINCT FROM p_lead_ra THEN 'lead_ra' END,
            CASE WHEN min_days IS DISTINCT FROM p_min_days THEN 'min_days' END,
            CASE WHEN min_qty IS DISTINCT FROM p_min_qty THEN 'min_qty' END,
            CASE WHEN max_days IS DISTINCT FROM p_max_days THEN 'max_days' END,
            CASE WHEN qty_flag IS DISTINCT FROM p_qty_flag THEN 'qty_flag' END,
            CASE WHEN smm IS DISTINCT FROM p_smm THEN 'smm' END,
            CASE WHEN sve IS DISTINCT FROM p_sve THEN 'sve' END,
            CASE WHEN sva IS DISTINCT FROM p_sva THEN 'sva' END,
            CASE WHEN me IS DISTINCT FROM p_me THEN 'me' END,
            CASE WHEN be IS DISTINCT FROM p_be THEN 'be' END,
            CASE WHEN tol IS DISTINCT FROM p_tol THEN 'tol' END], lambda x: x IS NOT NULL) AS changed
    FROM lagged WHERE previous_ts IS NOT NULL
)
SELECT * FROM diffs WHERE len(changed) > 0
