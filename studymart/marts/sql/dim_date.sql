SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS full_date,
       year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       monthname(day) AS month_name, weekofyear(day)::INTEGER AS week, dayofmonth(day)::INTEGER AS day_of_month,
       isodow(day)::INTEGER AS day_of_week, dayname(day) AS day_name, isodow(day) > 5 AS is_weekend,
       day IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM (SELECT unnest(generate_series(DATE '1980-01-01', DATE '2099-12-31', INTERVAL 1 DAY))::DATE AS day)
