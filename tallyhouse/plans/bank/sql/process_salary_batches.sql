SELECT
    seq,
    position,
    outcome,
    if(outcome = 'paid', company, NULL) AS from_account_id,
    if(outcome = 'paid', payee, NULL) AS to_account_id,
    if(outcome = 'paid', amount, NULL) AS amount
FROM {decided_items}
