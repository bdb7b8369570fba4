-- Training RMSE of the linear, ridge and lasso fits of every series.
-- Parts: samples
SELECT * FROM errors
