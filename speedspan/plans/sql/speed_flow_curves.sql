SELECT segment AS nama_segment, count(*) AS point_count, regr_intercept(speed, (flow / 1000) ^ 2) AS free_speed,
       -regr_slope(speed, (flow / 1000) ^ 2) AS slowdown, max(flow) AS max_flow
FROM flow_points
GROUP BY segment
HAVING count(*) >= 8 AND count(DISTINCT flow) > 1
