SELECT seq, outcome, reason, paid FROM $settled_queue
