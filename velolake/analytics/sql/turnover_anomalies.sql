WITH slots AS (
    SELECT station_id, hour_of_day, day_type, median(turnover::DOUBLE) AS usual_turnover,
           greatest(mad(turnover::DOUBLE), 1) AS spread
    FROM changes
    GROUP BY ALL
    HAVING count(turnover) >= 5
)
SELECT station_id, join_hour, turnover, usual_turnover, spread,
       (turnover - usual_turnover) / spread AS score
FROM changes
JOIN slots USING (station_id, hour_of_day, day_type)
WHERE abs(score) >= 6
