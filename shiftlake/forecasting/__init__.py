"""Models learned from the history of lines: breakdown risk and daily output."""
