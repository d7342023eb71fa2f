SELECT * EXCLUDE (arrival, actions, raw_channel) FROM ${cleaned_receipts}
