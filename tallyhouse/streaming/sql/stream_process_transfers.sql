FROM {process_transfers}
