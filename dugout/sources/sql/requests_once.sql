-- The stored transfer requests without repeated deliveries.
SELECT DISTINCT * FROM transfer_requests
