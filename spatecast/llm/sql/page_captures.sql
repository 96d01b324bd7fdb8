WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits make four of base 32.
    array_to_string(list_transform(range(32), lambda place: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + (('0x' || substr(hex_digest, 1 + 5 * (place // 4), 5))::BIGINT >> (15 - 5 * (place % 4))) % 32, 1)), '')
        AS payload_digest,
    CASE WHEN page_id = first_page THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_page, page_id) AS refers_to
FROM hashed
