SELECT Manufacturer, count(*) AS Total FROM airplanes GROUP BY Manufacturer
