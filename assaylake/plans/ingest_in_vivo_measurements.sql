SELECT *, 1000 AS run_id FROM in_vivo_delivery
