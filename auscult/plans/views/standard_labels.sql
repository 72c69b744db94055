-- The standard labels of each text column, with their order from 1.
SELECT column_name, unnest(labels) AS category, generate_subscripts(labels, 1) AS label_order
FROM (VALUES
    ('sex', ['Female', 'Male']),
    ('cholesterol_level', ['Normal', 'Borderline High', 'High']),
    ('glucose_level', ['Normal', 'Prediabetes', 'Diabetes']),
    ('smoking_status', ['Non-Smoker', 'Smoker']),
    ('alcohol_intake', ['No/Rarely', 'Yes/Regularly']),
    ('physical_activity', ['Inactive/Low', 'Active']),
    ('target', ['No Disease', 'Disease'])
) AS lists(column_name, labels)
