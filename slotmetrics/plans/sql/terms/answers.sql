-- Each response once, with its error code, items and status.
(
    WITH parsed AS (
        SELECT *, CASE WHEN error IS NULL THEN try_cast(body AS JSON) END AS doc FROM (SELECT DISTINCT * FROM responses)
    ), checked AS (
        SELECT *, coalesce(
            json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, '$.info'), 'NULL') IN ('OBJECT', 'NULL')
            AND coalesce(json_type(doc, '$.data'), 'NULL') IN ('OBJECT', 'NULL')
            AND coalesce(json_type(doc, '$.data.clickMonitorParamList'), 'NULL') IN ('ARRAY', 'NULL')
            AND list_has_all(['OBJECT'], json_type(doc, '$.data.clickMonitorParamList[*]')),
            false
        ) AS well_formed
        FROM parsed
    )
    SELECT
        * EXCLUDE (doc),
        CASE WHEN well_formed THEN doc ->> '$.info.errorCode' END AS error_code,
        CASE WHEN well_formed THEN json_extract(doc, '$.data.clickMonitorParamList[*]') ELSE [] END AS items,
        CASE
            WHEN error IS NOT NULL THEN 'transport_error'
            WHEN NOT well_formed THEN 'malformed'
            WHEN error_code = 'user_not_login' THEN 'not_logged_in'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM checked
)
