SELECT seq, pos, id, number, price, currency, rate, common_amount FROM $queue_lines
