SELECT seq, position, iin, amount, description FROM {unpacked_batches} WHERE position > 0
