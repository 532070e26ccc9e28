SELECT feed,
       unnest(CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' ELSE [body] END) AS item
FROM attempts
WHERE landed
