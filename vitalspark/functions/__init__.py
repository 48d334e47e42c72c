"""Column expressions shared by the operators: time, waveform decoding and text rules."""
