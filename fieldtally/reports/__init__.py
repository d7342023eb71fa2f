"""Reports on volume, value, outcomes and turnaround, by party, period and channel."""
