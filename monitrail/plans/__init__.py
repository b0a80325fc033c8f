"""Multi-stage plans: one-window exports, incremental passes and encrypted delivery."""
