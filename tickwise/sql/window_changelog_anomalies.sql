WITH u AS (SELECT DISTINCT * FROM window_updates),
p AS (SELECT *, lag(count) OVER (PARTITION BY symbol, startTime ORDER BY seq) AS prev FROM u)
SELECT seq, symbol, startTime, 'misaligned' AS problem FROM p WHERE startTime % 30000 <> 0
UNION ALL SELECT seq, symbol, startTime, 'bad_end' FROM p WHERE endTime <> startTime + 30000
UNION ALL SELECT seq, symbol, startTime, 'non_positive' FROM p WHERE count < 1
UNION ALL SELECT seq, symbol, startTime, 'count_decrease' FROM p WHERE count < prev
UNION ALL SELECT seq, symbol, startTime, 'before_start' FROM p WHERE record_ms < startTime
