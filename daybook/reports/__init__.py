"""Reports: functions that take a ledger and return a single DataFrame covering all of its books."""
