WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        row_number() OVER same_payload = 1 AS is_response,
        first_value(page_id) OVER same_payload AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW same_payload AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST))
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n : n + 4])::INT + 1] FOR n IN range(1, 160, 5)],
        '') AS payload_digest,
    IF(is_response, 'response', 'revisit') AS record_type,
    IF(is_response, NULL, response_id) AS refers_to
FROM payloads
