SELECT rid, coalesce(arg_max(sent.reply, seq), slot.reply) AS reply, max(seq) AS seq, count(seq) AS writes
FROM reply_slots slot LEFT JOIN $settle_order_backlog sent USING (rid)
GROUP BY rid, slot.reply
