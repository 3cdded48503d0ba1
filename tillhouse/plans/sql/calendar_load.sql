WITH typed AS (
    SELECT nullif(date_key, '') AS date_key,
           CASE WHEN regexp_full_match(date_key, ' *\d\d-\d\d-\d{4} *')
                THEN try_strptime(trim(date_key), '%d-%m-%Y')::DATE END AS calendar_date,
           try_cast(regexp_extract(cal_year, '^ *[+-]?\d+ *$') AS INTEGER) AS cal_year,
           try_cast(regexp_extract(cal_month, '^ *[+-]?\d+ *$') AS INTEGER) AS cal_month,
           try_cast(regexp_extract(cal_week, '^ *[+-]?\d+ *$') AS INTEGER) AS cal_week,
           nullif(day_of_week, '') AS day_of_week,
           CASE upper(trim(is_weekend, ' ')) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END
               AS is_weekend,
           CASE upper(trim(is_holiday, ' ')) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END
               AS is_holiday,
           nullif(holiday_name, '') AS holiday_name
    FROM date_dim)
SELECT *,
       coalesce(cal_year = year(calendar_date) AND cal_month = month(calendar_date)
                AND cal_week = week(calendar_date) AND day_of_week = dayname(calendar_date)
                AND is_weekend = (isodow(calendar_date) IN (6, 7))
                AND is_holiday = (holiday_name IS NOT NULL), false) AS consistent
FROM typed
