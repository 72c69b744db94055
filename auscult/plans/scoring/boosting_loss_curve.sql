WITH margins AS (
    SELECT model_id, tree_no, target, bias + sum(leaf_value) OVER (PARTITION BY model_id, row_key ORDER BY tree_no) AS m
    FROM leaf_hits JOIN model_packages USING (model_id) WHERE kind = 'patient'
), losses AS (
    SELECT model_id, tree_no, avg(ln(1 + exp(m)) - target * m) AS log_loss FROM margins GROUP BY ALL
), tracked AS (
    SELECT *, min([log_loss, tree_no]) OVER (PARTITION BY model_id ORDER BY tree_no)[2] AS best_so_far FROM losses
), stopped AS (
    SELECT *, tree_no <= coalesce(min(tree_no) FILTER (tree_no - best_so_far >= 40) OVER (PARTITION BY model_id), tree_no)
              AS reached
    FROM tracked
)
SELECT model_id, tree_no, log_loss, reached,
       tree_no = max(best_so_far) FILTER (reached) OVER (PARTITION BY model_id) AS is_best
FROM stopped
