CASE WHEN class_num BETWEEN 401 AND 435 OR class_num BETWEEN 490 AND 492 OR class_num BETWEEN 496 AND 499
       OR class_num BETWEEN 500 AND 535 OR class_num BETWEEN 590 AND 592 OR class_num BETWEEN 597 AND 599
       OR class_num BETWEEN 700 AND 799 OR class_num BETWEEN 800 AND 835 OR class_num IN (891, 892, 897, 899)
       THEN 'Commercial'
     WHEN class_num BETWEEN 480 AND 489 OR class_num = 493 OR class_num BETWEEN 550 AND 589 OR class_num = 593
       OR class_num BETWEEN 600 AND 699 OR class_num BETWEEN 850 AND 890 OR class_num = 893
       THEN 'Industrial' END
