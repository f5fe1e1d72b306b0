-- uses: live_lots
-- Live positions whose lots and transactions disagree, whatever became of their account and security.
SELECT position_id, book_id, coalesce(in_lots, 0) AS by_lots, coalesce(traded, 0) AS by_trades
FROM positions
LEFT JOIN (SELECT position_id, sum(units) AS in_lots FROM live_lots GROUP BY ALL) USING (position_id)
LEFT JOIN (SELECT position_id, sum(units) AS traded FROM txns WHERE deletion_count = 0 GROUP BY ALL) USING (position_id)
WHERE deletion_count = 0 AND abs(by_lots - by_trades) > 0.0001
