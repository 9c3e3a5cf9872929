SELECT seq, target, outcome, if(outcome = 'accepted', id, NULL) AS row_key FROM {judged_shop_rows}
