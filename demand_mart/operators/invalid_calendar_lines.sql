-- shared: factory_calendar_rows
-- Plain calendar lines that are short, undated or carry unreadable shifts.
SELECT line, reason FROM (
    SELECT line, unnest([
        CASE WHEN length(line) < 62 THEN 'short' END,
        CASE WHEN try_strptime(date, '%d.%m.%Y') IS NULL THEN 'date' END,
        CASE WHEN trim(shifts) <> '' AND NOT regexp_full_match(trim(shifts), '-?[0-9]+') THEN 'shifts' END]) AS reason
    FROM fields WHERE trim(tma) = ''
) WHERE reason IS NOT NULL
