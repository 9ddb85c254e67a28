SELECT seq, valid_from, payer_rate FROM $screened_orders
