-- Won leads and value per labelled origin, paid traffic first, with subtotals and the total.
WITH won AS (
  SELECT effective_origin AS origin, effective_origin IN ('meta', 'google') AS paid,
         count(*) AS n, sum(CAST(coalesce(sale_value, 0) AS DECIMAL(38, 6))) AS value
  FROM (__LEAD_ATTRIBUTION__) a WHERE stage = 'ganho' GROUP BY ALL),
labels(code, text) AS (VALUES
    ('meta', 'Meta / CTWA'), ('google', 'Google Ads'), ('organico', 'Orgânico'), ('indicacao', 'Indicação'), ('remarketing', 'Remarketing'),
    ('instagram', 'Instagram'), ('google_meu_negocio', 'Google Meu Negócio'), ('site', 'Site'), ('whatsapp', 'WhatsApp'), ('outro', 'Outro'),
    ('manual', 'Cadastro manual'), ('desconhecido', 'Desconhecido')),
lines AS (
  SELECT CASE WHEN paid THEN 1 ELSE 3 END AS block, origin, coalesce(text, origin) AS label, n, value AS won
  FROM won LEFT JOIN labels ON code = origin
  UNION ALL SELECT 2, '', 'Tráfego (subtotal)', coalesce(sum(n) FILTER (WHERE paid), 0), coalesce(sum(value) FILTER (WHERE paid), 0) FROM won
  UNION ALL SELECT 4, '', 'Orgânico (subtotal)', coalesce(sum(n) FILTER (WHERE NOT paid), 0), coalesce(sum(value) FILTER (WHERE NOT paid), 0) FROM won
  UNION ALL SELECT 5, '', 'Total', coalesce(sum(n), 0), coalesce(sum(value), 0) FROM won)
SELECT row_number() OVER (ORDER BY block, won DESC, origin)::INT AS position, label, n::BIGINT AS n, won::DOUBLE AS won
FROM lines ORDER BY position
