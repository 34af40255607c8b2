-- One row per valid descriptor.
WITH descriptors AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT set_id, (generate_subscripts(features, 1) - 1)::INT AS idx,
               image_name, split, label, unnest(features) AS descriptor
        FROM descriptor_sets
    )
    WHERE len(descriptor) = 128 AND len(list_filter(descriptor, lambda v: isfinite(v))) = 128
)
SELECT * FROM descriptors
