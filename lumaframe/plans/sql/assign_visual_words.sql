-- The nearest dictionary word of every valid descriptor.
WITH descriptors AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT set_id, (generate_subscripts(features, 1) - 1)::INT AS idx,
               image_name, split, label, unnest(features) AS descriptor
        FROM descriptor_sets
    )
    WHERE len(descriptor) = 128 AND len(list_filter(descriptor, lambda v: isfinite(v))) = 128
),
words AS (
    SELECT word::INT AS word, weights[word * 128 + 1 : word * 128 + 128]::DOUBLE[] AS centre
    FROM (
        SELECT unnest(range(100)) AS word, layers[1].weights AS weights
        FROM saved_models
        WHERE model = 'dictionary' AND finished
    )
),
assigned AS (
    SELECT set_id, idx, (list_position(gaps, list_min(gaps)) - 1)::INT AS word,
           list_min(gaps) AS distance
    FROM (
        SELECT set_id, idx, list_transform(centres, lambda c: list_distance(c, descriptor)) AS gaps
        FROM (SELECT *, (SELECT list(centre ORDER BY word) FROM words) AS centres FROM descriptors)
    )
)
SELECT * FROM assigned
