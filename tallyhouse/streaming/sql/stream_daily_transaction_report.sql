FROM {daily_transaction_report}
