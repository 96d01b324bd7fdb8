-- Works on the file's hexadecimal text, two characters to a byte. Little-endian values are reversed bytewise.
WITH RECURSIVE records AS (
    SELECT file_id, 0 AS record_no, '' AS body, hex(file_bytes)[201:] AS rest
    FROM boundary_files
    WHERE file_kind IN ('polygon_shp', 'outlet_shp')
    UNION ALL
    SELECT file_id, record_no + 1, rest[17:16 + 4 * words], rest[17 + 4 * words:]
    FROM (SELECT *, try_cast('0x' || rest[9:16] AS BIGINT) AS words FROM records)
    WHERE len(rest) >= 16 AND words < 2147483648
), worded AS (
    SELECT file_id, record_no, list_transform(regexp_extract_all(body, '.{8}'),
        lambda w: ('0x' || w[7:8] || w[5:6] || w[3:4] || w[1:2])::BIGINT) AS w
    FROM records
), laid_out AS (
    SELECT *, if(w[1] = 1, 1, w[11]) AS vertex_count, if(w[1] = 1, 1, 11 + w[10]) AS lead_words,
        if(w[1] = 1, [0], w[12:11 + w[10]]) AS starts
    FROM worded
    WHERE w[1] IN (1, 5) AND len(w) >= lead_words + 4 * vertex_count
), decoded AS (
    SELECT *, list_transform(range(vertex_count), lambda v: list_transform([1, 3], lambda half:
        ((w[lead_words + 4 * v + half + 1]::UBIGINT * 4294967296::UBIGINT) | w[lead_words + 4 * v + half]::UBIGINT)
            ::BIT::DOUBLE)) AS vertices
    FROM laid_out
), ringed AS (
    SELECT file_id, record_no, if(w[1] = 1, 'Point', 'Polygon') AS geom_type, list_filter(
        list_transform(
            list_transform(starts, lambda s, i: vertices[s + 1:coalesce(starts[i + 1], vertex_count)]),
            lambda ring: if(ring[1] != ring[-1], list_append(ring, ring[1]), ring)),
        lambda ring: w[1] = 1 OR len(ring) >= 4) AS rings
    FROM decoded
)
SELECT file_id, watershed_id, file_kind, row_number() OVER (PARTITION BY file_id ORDER BY record_no)::INT AS feature_no,
    geom_type, rings
FROM ringed JOIN boundary_files USING (file_id)
WHERE len(rings) > 0
