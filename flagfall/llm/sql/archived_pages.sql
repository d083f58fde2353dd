WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1]
           FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
