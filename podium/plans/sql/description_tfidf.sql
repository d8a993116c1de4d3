-- TF-IDF of lower-cased letter/digit tokens of product descriptions.
WITH d AS (
    SELECT product_id, regexp_extract_all(description, '[\p{L}\p{Nd}]+') AS toks
    FROM products WHERE description IS NOT NULL
), d2 AS (SELECT * FROM d WHERE len(toks) > 0),
t AS (SELECT product_id, len(toks) AS n_tok, lower(unnest(toks)) AS token FROM d2),
tf AS (SELECT product_id, token, count(*) / any_value(n_tok) AS tf FROM t GROUP BY product_id, token),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token)
SELECT tf.product_id, tf.token, tf.tf, ln((SELECT count(*) FROM d2) / df.df) AS idf,
       tf.tf * ln((SELECT count(*) FROM d2) / df.df) AS tfidf
FROM tf JOIN df USING (token)
