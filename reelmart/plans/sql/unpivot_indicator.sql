SELECT * FROM wide_figures
