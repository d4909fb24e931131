-- Requests and the records of uploaded files, validated. Files are split with a running count of
-- quotes, which tells a separator from the same character inside a quoted cell.
WITH pieces AS (
    SELECT upload_id, place, piece,
        sum((piece = '"')::INTEGER) OVER (PARTITION BY upload_id ORDER BY place) % 2 = 0 AS outside,
        outside AND piece IN (chr(10), chr(13) || chr(10)) AS ends_line,
        ends_line OR (outside AND piece = ',') AS ends_cell
    FROM (
        SELECT upload_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT upload_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '')
                || chr(10),
                                                 '\r?\n|[",\r]|[^",\r\n]+') AS parts
            FROM csv_uploads))
), numbered AS (
    SELECT *, sum(ends_line::INTEGER) OVER so_far - ends_line::INTEGER AS line,
        sum(ends_cell::INTEGER) OVER so_far - ends_cell::INTEGER AS cell
    FROM pieces WINDOW so_far AS (PARTITION BY upload_id ORDER BY place)
), cells AS (
    SELECT upload_id, line, cell, string_agg(if(ends_cell, '', piece), '' ORDER BY place) AS raw
    FROM numbered GROUP BY ALL
), lines AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line) - 2 AS ligne,
        list(nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '') ORDER BY cell)
            AS cells
    FROM cells GROUP BY upload_id, line HAVING count(*) > 1 OR max(raw) <> ''
), raw_inputs AS (
    SELECT DISTINCT * FROM scoring_requests
    UNION ALL BY NAME
    SELECT upload_id, body.ligne, header.cells AS header,
        body.cells[list_position(header.cells, 'client_type')] AS client_type,
        body.cells[list_position(header.cells, 'budget_total')] AS budget_total,
        body.cells[list_position(header.cells, 'destination')] AS destination,
        body.cells[list_position(header.cells, 'saison')] AS saison,
        body.cells[list_position(header.cells, 'duree_jours')] AS duree_jours,
        body.cells[list_position(header.cells, 'type_hebergement')] AS type_hebergement,
        body.cells[list_position(header.cells, 'prix_vol')] AS prix_vol,
        body.cells[list_position(header.cells, 'meteo_prevue')] AS meteo_prevue,
        body.cells[list_position(header.cells, 'activite_principale')] AS activite_principale
    FROM lines AS body JOIN lines AS header USING (upload_id)
    WHERE header.ligne = -1
), parsed AS (
    SELECT * EXCLUDE (budget_total, duree_jours, prix_vol),
        nullif(try_cast(regexp_extract(COLUMNS(['budget_total', 'duree_jours', 'prix_vol']),
            '^[\t-\r\x85\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
                || '[\t-\r\x85\p{Z}]*$',
            1) AS DOUBLE), 'inf')
    FROM raw_inputs
), checked AS (
    SELECT *, list_filter([
            if(length(client_type) > 0, NULL, 'client_type'),
            if(budget_total > 0, NULL, 'budget_total'),
            if(length(destination) > 0, NULL, 'destination'),
            if(length(saison) > 0, NULL, 'saison'),
            if(duree_jours BETWEEN 1 AND 365 AND duree_jours % 1 = 0, NULL, 'duree_jours'),
            if(length(type_hebergement) > 0, NULL, 'type_hebergement'),
            if(prix_vol >= 0, NULL, 'prix_vol'),
            if(length(meteo_prevue) > 0, NULL, 'meteo_prevue'),
            if(length(activite_principale) > 0, NULL, 'activite_principale')
        ], lambda name: name IS NOT NULL) AS failing,
        if(failing = [] AND prix_vol > budget_total, ['budget_coherence'], failing) AS errors,
        errors = [] AS accepted
    FROM parsed
)
SELECT request_id, received_at, upload_id, ligne, header, accepted, errors,
    if(accepted, COLUMNS(['budget_total', 'duree_jours', 'prix_vol']), NULL),
    if(accepted, lower(regexp_replace(
        COLUMNS(['client_type', 'destination', 'saison', 'type_hebergement', 'meteo_prevue',
                 'activite_principale']), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')), NULL)
FROM checked
