-- The cancellation codes with their meanings.
SELECT *
FROM (VALUES ('A', 'Carrier'), ('B', 'Weather'), ('C', 'National Air System'), ('D', 'Security'))
    reasons(cancellation_code, reason)
