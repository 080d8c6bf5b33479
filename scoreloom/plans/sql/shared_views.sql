-- Views that the statements in this folder share. Scores and counts are held as lists.
WITH RECURSIVE

classes AS (
    SELECT k::INTEGER AS k, 'Class_' || k AS label FROM range(1, 10) AS numbers(k)
),
features AS (
    SELECT feature::INTEGER AS feature FROM range(1, 94) AS numbers(feature)
),

-- Score rows: x as stored, c clamped, p normalised (null if unsound), q clamped once more.
score_rows AS NOT MATERIALIZED (
    SELECT
        *,
        len(list_filter(x, lambda v: isfinite(v))) = 9 AS sound,
        list_transform(x, lambda v: least(greatest(v, 1e-15), 1 - 1e-15)) AS c,
        CASE WHEN sound THEN list_transform(c, lambda v: v / list_sum(c)) END AS p,
        list_transform(p, lambda v: least(greatest(v, 1e-15), 1 - 1e-15)) AS q
    FROM (
        SELECT 'test' AS split, id, model, written_at, [*COLUMNS('^class_')] AS x FROM test_scores
        UNION ALL
        SELECT 'train', id, model, NULL, [*COLUMNS('^class_')] FROM (SELECT DISTINCT * FROM train_scores)
    )
),
history AS (SELECT * FROM score_rows WHERE split = 'test'),
models AS (SELECT DISTINCT model FROM test_scores),
latest AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY written_at DESC) = 1
),
kept AS (SELECT * FROM latest WHERE sound),
judged AS (
    SELECT s.*, classes.k AS truth
    FROM score_rows s JOIN train_counts t USING (id) JOIN classes ON t.target = classes.label
    WHERE split = 'train' AND sound
),

-- Co-losses of every ordered pair of models, with hard and with soft truth.
shared_ids AS (
    SELECT
        a.model AS model_a,
        b.model AS model_b,
        count(*) // 9 AS n_ids,
        -avg(ln(CASE WHEN a.c[k] = list_max(a.c) THEN b.q[k] ELSE 1 - b.q[k] END)) AS hard,
        -avg(a.q[k] * ln(b.q[k]) + (1 - a.q[k]) * ln(1 - b.q[k])) AS soft
    FROM kept a JOIN kept b USING (id), classes
    GROUP BY ALL
),
colosses AS (
    SELECT
        a.model AS model_a,
        b.model AS model_b,
        coalesce(n_ids, 0) AS n_ids,
        CASE WHEN a.model = b.model THEN 1 ELSE hard END AS hard,
        CASE WHEN a.model = b.model THEN 1 ELSE soft END AS soft
    FROM models a JOIN models b ON true
    LEFT JOIN shared_ids s ON s.model_a = a.model AND s.model_b = b.model
),

-- Product blends over the members that are present.
members AS (SELECT *, count(*) OVER (PARTITION BY blend) AS n_members FROM blend_members),
blend_cells AS (
    SELECT
        blend, id, k, count(*) AS n_present, count(*) = any_value(n_members) AS complete,
        exp(sum(ln(p[k])) - max(sum(ln(p[k]))) OVER (PARTITION BY blend, id)) AS scaled
    FROM kept JOIN members USING (model), classes
    GROUP BY blend, id, k
),
product_blends AS (
    SELECT *, list_transform(c, lambda v: v / list_sum(c)) AS p
    FROM (
        SELECT
            blend, id, n_present, complete,
            list(least(greatest(scaled, 1e-15), 1 - 1e-15) ORDER BY k) AS c
        FROM blend_cells
        GROUP BY ALL
    )
),

-- Count rows, their cells, and TF-IDF fitted on the training split.
items AS (
    SELECT *, len(list_filter(counts, lambda v: v >= 0)) = 93 AS usable
    FROM (
        SELECT 'train' AS split, id, target, [*COLUMNS('^feat_')] AS counts FROM train_counts
        UNION ALL
        SELECT 'test', id, NULL, [*COLUMNS('^feat_')] FROM test_counts
    )
),
cells AS (
    SELECT split, id, usable, feature, counts[feature]::DOUBLE AS n FROM items, features
),
splits AS (SELECT unnest(['train', 'test']) AS split),
idfs AS (
    SELECT
        split, feature, count(n) AS n_rows, count(*) FILTER (n > 0) AS n_nonzero,
        ln((1 + n_rows) / (1 + n_nonzero)) + 1 AS idf
    FROM splits JOIN features ON true
    LEFT JOIN (SELECT * FROM cells WHERE usable) USING (split, feature)
    GROUP BY split, feature
),
tfidf AS (
    SELECT
        cells.split, id, feature, n, idf,
        CASE WHEN n = 0 THEN 0 ELSE
            n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY cells.split, id))
        END AS weight
    FROM cells JOIN idfs USING (feature)
    WHERE usable AND idfs.split = 'train'
),

-- Every usable item passed through every saved network, layer by layer.
layer_outputs(network, split, id, layer, x) AS (
    SELECT network, split, id, 0, x
    FROM
        (SELECT split, id, list(weight ORDER BY feature) AS x FROM tfidf GROUP BY ALL),
        (SELECT DISTINCT network FROM network_layers)
    UNION ALL
    SELECT
        network, split, id, layer,
        CASE activation
            WHEN 'linear' THEN z
            WHEN 'relu' THEN list_transform(z, lambda v: greatest(v, 0))
            WHEN 'sigmoid' THEN list_transform(z, lambda v: 1 / (1 + exp(-v)))
            WHEN 'steep_sigmoid' THEN list_transform(z, lambda v: 1 / (1 + exp(-slope * v)))
            ELSE list_transform(z, lambda v: 1 / list_sum(list_transform(z, lambda u: exp(u - v))))
        END
    FROM (
        SELECT
            units.network, split, id, units.layer, activation, slope,
            list(unit_bias + list_dot_product(unit_weights, x) ORDER BY unit) AS z
        FROM layer_outputs AS inputs
        JOIN (
            SELECT
                network, layer, activation, slope, unit, coalesce(bias[unit + 1], 0) AS unit_bias,
                weights[unit * n_in + 1 : (unit + 1) * n_in] AS unit_weights
            FROM network_layers, range(n_out) AS numbers(unit)
        ) AS units ON units.network = inputs.network AND units.layer = inputs.layer + 1
        GROUP BY ALL
    )
),
network_outputs AS (
    SELECT
        network, split, id, x,
        list_transform(x, lambda v: least(greatest(v, 1e-15), 1 - 1e-15)) AS c,
        list_transform(c, lambda v: v / list_sum(c)) AS p
    FROM layer_outputs
    JOIN (SELECT network, max(layer) AS layer FROM network_layers GROUP BY ALL) USING (network, layer)
),

-- Delivered lines, split into stripped fields f.
count_fields AS (
    SELECT
        path, line_no,
        list_transform(string_split(line, ','), lambda v: trim(v, ' "' || chr(13) || chr(65279))) AS f
    FROM count_csv_lines
),
count_headers AS (
    SELECT path, len(f) AS width
    FROM count_fields, (SELECT ['id'] || list('feat_' || feature ORDER BY feature) AS h FROM features)
    WHERE line_no = 1 AND (f = h OR f = h || ['target'])
),
count_lines AS (
    SELECT
        *,
        CASE
            WHEN line_no = 1 OR width IS NULL THEN NULL
            WHEN f = [''] THEN 'blank'
            WHEN len(f) != width THEN 'wrong_width'
            WHEN len(list_filter(f[1:94], lambda v: regexp_full_match(v, '[0-9]{1,18}'))) < 94
                THEN 'bad_value'
            ELSE 'accepted'
        END AS status
    FROM count_fields LEFT JOIN count_headers USING (path)
),
score_fields AS (
    SELECT
        path, line_no,
        list_transform(string_split(line, ','), lambda v: trim(v, ' "' || chr(13) || chr(65279))) AS f
    FROM score_csv_lines
    WHERE ends_with(path, '.csv')
),
score_lines AS (
    SELECT
        path, line_no, regexp_replace(path, '/[^/]*$', '') AS model, try_cast(f[1] AS BIGINT) AS id,
        list(try_cast(field AS DOUBLE) ORDER BY k) AS x
    FROM (
        SELECT body.*, k, body.f[1 + list_position(header.f[2:], label)] AS field
        FROM score_fields body JOIN score_fields header USING (path), classes
        WHERE header.line_no = 1 AND len(header.f) = 10 AND body.line_no != 1 AND len(body.f) = 10
    )
    WHERE regexp_full_match(f[1], '[0-9]{1,18}')
        AND regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(field AS DOUBLE))
    GROUP BY ALL
    HAVING count(*) = 9
)
