SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN createdTime IS NULL THEN 'null_time' END,
      CASE WHEN BlockName IS NULL THEN 'null_block' END,
      CASE WHEN Crops IS NULL THEN 'null_crop' END,
      CASE WHEN convertedDate IS NULL THEN 'bad_date' END,
      CASE WHEN BlockName = '0' THEN 'placeholder_block' END], lambda x: x IS NOT NULL) AS reasons
  FROM staged)
WHERE len(reasons) > 0
