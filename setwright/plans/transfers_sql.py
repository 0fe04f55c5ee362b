"""DuckDB reference queries for the transfer jobs."""

_N_CHUNKS = "greatest((octet_length(payload) + 10023) // 10024, 1)::INT"

# unnest copies the payload into every output row, so split large payloads into 50-chunk slices first.
PAYLOAD_CHUNKS = f"""
WITH pieces AS (
    SELECT payload_id, n_chunks, first, payload[first * 10024 + 1:(first + 50) * 10024] AS piece
    FROM (SELECT *, {_N_CHUNKS} AS n_chunks, unnest(range(0, {_N_CHUNKS}, 50)) AS first
          FROM payloads WHERE payload IS NOT NULL)
), chunks AS (
    SELECT *, piece[place * 10024 + 1:(place + 1) * 10024] AS chunk
    FROM (SELECT *, unnest(range(least(n_chunks - first, 50))) AS place FROM pieces)
)
SELECT payload_id, (first + place)::INT AS seq, n_chunks, octet_length(chunk)::INT AS n_bytes,
       sha256(chunk) AS chunk_digest
FROM chunks"""

CHUNK_USAGE = f"""
SELECT chunk_digest, n_bytes, count(*) AS n_uses, count(DISTINCT payload_id) AS n_payloads
FROM ({PAYLOAD_CHUNKS}) GROUP BY ALL"""

DELIVERIES = f"""
SELECT payload_id, sender, receiver, CASE WHEN payload IS NULL THEN 'rejected' ELSE 'delivered' END AS status,
       CASE WHEN payload IS NOT NULL THEN {_N_CHUNKS} END AS n_chunks, octet_length(payload) AS n_bytes,
       sha256(payload) AS payload_digest
FROM payloads"""

_TRANSFERS = """
WITH chunks AS MATERIALIZED (
    SELECT *, chunk IS NOT NULL AND seq >= 0 AND seq < n_chunks AS counts,
           min(sent_at) OVER (PARTITION BY transfer_id, n_chunks) AS started_at
    FROM (SELECT *, count(*) AS n_copies FROM payload_chunks GROUP BY ALL)
), transfers AS (
    SELECT transfer_id, n_chunks, started_at, min(receiver) AS receiver, (count(*) FILTER (counts))::INT AS n_received,
           n_chunks > 0 AND n_received = n_chunks AS is_complete,
           coalesce(sum(octet_length(chunk)) FILTER (counts), 0)::BIGINT AS n_bytes,
           CASE WHEN is_complete THEN sha256(unhex(string_agg(hex(chunk), '' ORDER BY seq) FILTER (counts)))
           END AS payload_digest,
           sum(n_copies - 1) AS n_repeats, max(sent_at) FILTER (counts) AS ended_at,
           (count(*) FILTER (counts AND sent_at <= started_at + INTERVAL 10 MINUTES))::INT AS n_in_time
    FROM chunks GROUP BY transfer_id, n_chunks, started_at
)"""

TRANSFER_STATUS = f"""{_TRANSFERS}
SELECT transfer_id, n_chunks, CASE WHEN is_complete THEN 'complete' ELSE 'incomplete' END AS status, n_received,
       n_bytes, payload_digest
FROM transfers"""

COMPLETE_TRANSFERS = f"""{_TRANSFERS}
SELECT transfer_id, n_chunks, n_bytes, payload_digest FROM transfers WHERE is_complete"""

TIMEOUTS = f"{_TRANSFERS} SELECT transfer_id, n_chunks, started_at, n_in_time FROM transfers WHERE n_in_time < n_chunks"

MISSING_RANGES = f"""{_TRANSFERS}, missing AS (
    SELECT *, seq - row_number() OVER (PARTITION BY transfer_id, n_chunks ORDER BY seq) AS run
    FROM (SELECT transfer_id, n_chunks, unnest(range(n_chunks)) AS seq FROM transfers
          EXCEPT SELECT transfer_id, n_chunks, seq FROM chunks WHERE counts)
)
SELECT transfer_id, n_chunks, min(seq)::INT AS from_seq, (max(seq) + 1)::INT AS to_seq
FROM missing GROUP BY transfer_id, n_chunks, run"""

DAILY_SUMMARY = f"""{_TRANSFERS}
SELECT receiver, started_at::DATE AS started_on, count(*) AS n_transfers, count(*) FILTER (is_complete) AS n_complete,
       coalesce(sum(n_bytes) FILTER (is_complete), 0)::BIGINT AS n_bytes, sum(n_repeats)::BIGINT AS n_repeats,
       max(epoch_us(ended_at) - epoch_us(started_at)) FILTER (is_complete) AS max_micros
FROM transfers GROUP BY 1, 2"""
