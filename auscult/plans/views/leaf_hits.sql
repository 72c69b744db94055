-- The leaf value of every tree, for each labelled patient under each package and for each request under its own.
SELECT kind, row_key, target, model_id, tree_no, leaf_values[1 + list_sum(list_transform(
    inputs, lambda input, level:
        (coalesce(IF(isfinite(numbers[input]), numbers[input], NULL), feature_defaults[input])
            > split_borders[level])::INT << (len(inputs) - level)))::INT] AS leaf_value
FROM (
    SELECT 'request' AS kind, request_id AS row_key, NULL AS target, model_id, numbers FROM request_numbers
    UNION ALL
    SELECT 'patient', patient_id, target, unnest((SELECT list(model_id) FROM model_packages)),
           [*COLUMNS(* EXCLUDE (patient_id, target))]
    FROM patient_features WHERE target IN (0, 1)
)
JOIN (
    SELECT model_id, tree_no, split_borders, leaf_values, feature_defaults,
           list_transform(split_features, lambda name: list_position(feature_names, name)) AS inputs
    FROM model_trees JOIN model_packages USING (model_id)
) USING (model_id)
