SELECT seq, outcome, amount_kzt FROM {decided_requests}
