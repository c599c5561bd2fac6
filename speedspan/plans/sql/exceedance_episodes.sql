SELECT segment AS nama_segment, min(slot) AS start_slot, max(slot) AS end_slot,
       5 * count(DISTINCT slot) AS episode_minutes, count(*) AS readings,
       max(rata2_prosen_kec) FILTER (NOT isnan(rata2_prosen_kec)) AS peak_percent
FROM timed JOIN exceeding_slots USING (segment, slot)
WHERE exceeds
GROUP BY segment, episode
