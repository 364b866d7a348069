"""The validation job: join the seven exports into one report that flags each referral as valid or possible fraud."""
