SELECT *, TIMESTAMP '2024-12-01' AS gold_loaded_at FROM fact
