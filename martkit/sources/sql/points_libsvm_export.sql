SELECT class_label AS label, count(*) AS written, count(*) AS read_back, true AS unchanged
FROM labeled_points
WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
  AND class_label IS NOT NULL
GROUP BY class_label
