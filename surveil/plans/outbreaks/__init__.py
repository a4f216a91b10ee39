"""Weekly surveillance: epidemic curves, alerts and clusters."""
