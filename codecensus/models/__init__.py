"""Models fitted to the corpus. Only a few model parameters are ever collected to the driver."""
