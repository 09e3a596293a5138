SELECT 'reporte_20240129_230509' AS report_name, *
FROM {{eligible_claims}}
