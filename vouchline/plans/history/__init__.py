"""Member, lead and reward decision histories: their current state and the earlier versions the report discards."""
