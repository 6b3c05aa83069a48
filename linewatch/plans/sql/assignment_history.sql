SELECT service_id, customer_id, segment, since AS valid_from, until AS valid_to FROM holdings
