WITH digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       -- Every five hex digits spell four letters of base32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex_digest, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5)) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM digested
