"""Read-only reports on source windows, stored features, requests and incident tickets."""
