SELECT service_id, customer_id, segment FROM assignment_now WHERE customer_id IS NOT NULL
