-- Names with several spellings, and the spelling to use.
WITH spellings AS (
  SELECT client_id, dimension, spelling, count(*) AS spots, CAST(sum(spend) AS DOUBLE) AS spend,
    nfc_normalize(lower(trim(regexp_replace(spelling, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')))) AS name
  FROM (SELECT client_id, spend, unnest(['station', 'creative', 'daypart']) AS dimension,
          unnest([station, creative, daypart]) AS spelling FROM spots)
  WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT client_id, dimension, spelling, first_value(spelling) OVER (PARTITION BY client_id, dimension, name
    ORDER BY spots DESC, spelling) AS use_spelling, spots, spend
FROM spellings QUALIFY count(*) OVER (PARTITION BY client_id, dimension, name) > 1
