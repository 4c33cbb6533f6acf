"""Build training texts with loss masks from chat event logs."""
