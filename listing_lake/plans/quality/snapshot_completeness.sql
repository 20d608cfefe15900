WITH as_text AS (
    SELECT * REPLACE (
        if(isnan(lat), '', (lat + 0)::VARCHAR) AS lat, if(isnan(lon), '', (lon + 0)::VARCHAR) AS lon,
        bedrooms::VARCHAR AS bedrooms, bathrooms::VARCHAR AS bathrooms,
        suites::VARCHAR AS suites, parkingSpace::VARCHAR AS parkingSpace,
        if(len(amenities) = 0, '', to_json(amenities)::VARCHAR) AS amenities)
    FROM flat_listings
),
profile AS (
    SELECT extracted_date, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
        count(*) FILTER (text = '') AS n_empty, count(DISTINCT nullif(text, '')) AS n_distinct,
        count(nullif(text, '')) / count(*) AS filled_share
    FROM as_text UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (extracted_date))))
    GROUP BY ALL
)
SELECT *, lag(filled_share) OVER (PARTITION BY column_name ORDER BY extracted_date) AS previous_share
FROM profile
