SELECT seq, outcome, if(outcome = 'accepted', id, NULL) AS customer_id FROM {judged_customers}
