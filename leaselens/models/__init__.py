"""Models trained on the device registry and lease history to reduce manual work for administrators."""
