"""Restartable batch workflows for loading, syncing, applying changes and maintenance."""
